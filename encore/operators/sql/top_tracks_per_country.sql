-- Per non-NULL billing country, every track tied for the highest line revenue.
with s as (
  select i.billing_country, t.track_id, t.name as track_name, il.quantity * il.unit_price as revenue
  from invoice i join invoice_line il on il.invoice_id = i.invoice_id
  join track t on t.track_id = il.track_id join genre g on g.genre_id = t.genre_id
  join album al on al.album_id = t.album_id join artist ar on ar.artist_id = al.artist_id
  where i.billing_country is not null),
gr as (select billing_country, track_id, track_name, cast(sum(revenue) as decimal(38,2)) as track_revenue
       from s group by 1, 2, 3)
select billing_country, track_id, track_name, track_revenue from gr
where track_revenue = (select max(g2.track_revenue) from gr g2 where g2.billing_country = gr.billing_country)
