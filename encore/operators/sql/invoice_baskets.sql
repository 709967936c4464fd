-- Invoices with lines: line count, header total and the customer's first such purchase.
with b as (select i.invoice_id, i.customer_id, i.invoice_date, i.billing_country, i.total, l.n
            from invoice i join (select invoice_id, count(*) as n from invoice_line group by invoice_id) l
            on l.invoice_id = i.invoice_id)
select invoice_id, customer_id, invoice_date, n as total_track, total as spending,
       min(invoice_date) over (partition by customer_id) as first_purchase
from b
