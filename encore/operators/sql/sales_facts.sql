-- One row per sold line with genre, album and artist present.
select il.invoice_line_id, il.invoice_id, i.customer_id, i.invoice_date, i.billing_country,
       t.track_id, t.name as track_name, g.genre_id, g.name as genre_name, al.album_id, al.title,
       ar.artist_id, ar.name as artist_name, il.quantity, il.unit_price,
       cast(il.quantity * il.unit_price as decimal(23,2)) as revenue
from invoice_line il
join invoice i on i.invoice_id = il.invoice_id
join track t on t.track_id = il.track_id
join genre g on g.genre_id = t.genre_id
join album al on al.album_id = t.album_id
join artist ar on ar.artist_id = al.artist_id
