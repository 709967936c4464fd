-- Best track, artist and genre of the USA market.
with s as (
  select t.track_id, t.name as track_name, g.genre_id, g.name as genre_name,
         ar.artist_id, ar.name as artist_name, il.quantity * il.unit_price as revenue
  from invoice i join invoice_line il on il.invoice_id = i.invoice_id
  join track t on t.track_id = il.track_id join genre g on g.genre_id = t.genre_id
  join album al on al.album_id = t.album_id join artist ar on ar.artist_id = al.artist_id
  where i.billing_country = 'USA'),
tr as (select 'track' as level, track_id as id, track_name as name, cast(sum(revenue) as decimal(38,2)) as revenue
       from s group by track_id, track_name order by revenue desc, id limit 1),
ar as (select 'artist' as level, artist_id as id, artist_name as name, cast(sum(revenue) as decimal(38,2)) as revenue
       from s group by artist_id, artist_name order by revenue desc, id limit 1),
ge as (select 'genre' as level, genre_id as id, genre_name as name, cast(sum(revenue) as decimal(38,2)) as revenue
       from s group by genre_id, genre_name order by revenue desc, id limit 1)
select * from tr union all select * from ar union all select * from ge
