-- Twenty track pairs sharing the most invoices, by a plain self-join.
with d as (select distinct i.invoice_id, t.track_id from invoice i join invoice_line il on il.invoice_id = i.invoice_id
           join track t on t.track_id = il.track_id),
p as (select x.track_id as a, y.track_id as b, count(*) as c from d x join d y
      on x.invoice_id = y.invoice_id and x.track_id < y.track_id group by 1, 2)
select a as track_id, b as track_id2, c as pairs_count from p order by c desc, a, b limit 20
