-- Genre share of line revenue in every non-NULL billing country.
with s as (
  select i.billing_country, g.genre_id, g.name as genre_name, il.quantity * il.unit_price as revenue
  from invoice i join invoice_line il on il.invoice_id = i.invoice_id
  join track t on t.track_id = il.track_id join genre g on g.genre_id = t.genre_id
  join album al on al.album_id = t.album_id join artist ar on ar.artist_id = al.artist_id
  where i.billing_country is not null),
gr as (select billing_country, genre_id, genre_name, cast(sum(revenue) as decimal(38,2)) as genre_revenue
       from s group by 1, 2, 3),
c as (select *, cast(genre_revenue * 100 as hugeint) as gc,
             cast(sum(genre_revenue) over (partition by billing_country) * 100 as hugeint) as tc from gr)
select billing_country, genre_id, genre_name, genre_revenue,
       case when tc = 0 then null else cast((2 * 10000 * gc + tc) // (2 * tc) as double) / 100 end as genre_percent
from c
