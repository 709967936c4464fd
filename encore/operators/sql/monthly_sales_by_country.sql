-- Invoices with lines, line revenue and lines per billing country and month.
select i.billing_country, cast(year(i.invoice_date) as int) as purchase_year,
       cast(month(i.invoice_date) as int) as purchase_month, count(distinct i.invoice_id) as sales_count,
       cast(sum(il.quantity * il.unit_price) as decimal(38,2)) as revenue_gen, count(*) as tracks_bought
from invoice i join invoice_line il on il.invoice_id = i.invoice_id
group by 1, 2, 3
