-- Usable invoice lines with their invoice, conformed country and catalog ids.
with spelled as (select trim(billing_country, ' ') as s, count(*) as n from invoice where billing_country is not null group by 1),
     best as (select lower(s) as k, s, row_number() over (partition by lower(s) order by n desc, s) as r from spelled),
     l as (select *, row_number() over (partition by invoice_id, track_id, unit_price, quantity order by invoice_line_id) as copy
           from invoice_line)
select l.invoice_line_id, l.invoice_id, i.customer_id, i.invoice_date, best.s as billing_country, l.track_id,
       t.genre_id, t.album_id, a.artist_id, l.quantity, l.unit_price, l.quantity * l.unit_price as revenue
from l join invoice i on i.invoice_id = l.invoice_id join track t on t.track_id = l.track_id
left join album a on a.album_id = t.album_id
left join best on best.r = 1 and best.k = lower(trim(i.billing_country, ' '))
where l.copy = 1
