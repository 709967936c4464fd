-- Kaplan-Meier estimate of staying a customer, per billing country of the first invoice.
with d as (select distinct customer_id, cast(invoice_date as date) as day from invoice),
     e as (select max(day) as last from d),
     n as (select customer_id, day, min(day) over (partition by customer_id) as first, cast(day + interval 1 year as date) as due,
                  coalesce(lead(day) over (partition by customer_id order by day), (select last from e)) as next from d),
     c as (select customer_id, min(first) as first, min(case when due < next then due end) as churn from n group by 1),
     p as (select customer_id, billing_country, row_number() over (partition by customer_id order by invoice_date, invoice_id) as r from invoice),
     t as (select billing_country, churn, datediff('day', first, coalesce(churn, (select last from e))) as t from c join p using (customer_id) where r = 1),
     g as (select billing_country, t, count(*) as n, count(churn) as churned from t group by 1, 2),
     a as (select *, cast(sum(n) over (partition by billing_country order by t desc) as bigint) as at_risk from g)
select billing_country, cast(t as int) as days_since_first, at_risk, churned,
       product(1 - churned / at_risk) over (partition by billing_country order by t) as survival
from a where churned > 0
