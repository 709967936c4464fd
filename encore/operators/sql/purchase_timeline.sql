-- Per invoice: date, next purchase date in (invoice_date, invoice_id) order, first date, threshold, data end.
with t as (select invoice_id, customer_id, billing_country, cast(invoice_date as date) as purchase_date,
            lead(cast(invoice_date as date)) over (partition by customer_id order by invoice_date, invoice_id) as next_purchase_date,
            min(cast(invoice_date as date)) over (partition by customer_id) as first_date,
            cast(cast(invoice_date as date) + interval 1 year as date) as churn_threshold,
            (select cast(max(invoice_date) as date) from invoice) as table_last_purchase
          from invoice)
select * from t
