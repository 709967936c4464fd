-- Line revenue per sold genre in the USA market, with the market total.
with s as (
  select g.genre_id, g.name as genre_name, il.quantity * il.unit_price as revenue
  from invoice i join invoice_line il on il.invoice_id = i.invoice_id
  join track t on t.track_id = il.track_id join genre g on g.genre_id = t.genre_id
  join album al on al.album_id = t.album_id join artist ar on ar.artist_id = al.artist_id
  where i.billing_country = 'USA'),
gr as (select genre_id, genre_name, cast(sum(revenue) as decimal(38,2)) as genre_revenue from s group by 1, 2)
select genre_id, genre_name, genre_revenue,
       cast((select sum(revenue) from s) as decimal(38,2)) as total_revenue
from gr
