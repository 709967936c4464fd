-- Best album by line revenue among USA-billed invoices, ties to the lower id.
with s as (
  select al.album_id, al.title, il.quantity * il.unit_price as revenue
  from invoice i join invoice_line il on il.invoice_id = i.invoice_id
  join track t on t.track_id = il.track_id join genre g on g.genre_id = t.genre_id
  join album al on al.album_id = t.album_id join artist ar on ar.artist_id = al.artist_id
  where i.billing_country = 'USA')
select album_id, title, cast(sum(revenue) as decimal(38,2)) as album_revenue
from s group by album_id, title order by album_revenue desc, album_id limit 1
