WITH old_rows AS (SELECT *, COUNT(*) AS n FROM customer_info GROUP BY ALL), new_rows AS (SELECT *, COUNT(*) AS n FROM customer_info_next GROUP BY ALL),
compared AS (
    SELECT COALESCE(o.customer_id, w.customer_id) AS customer_id, COALESCE(o.gender, w.gender) AS gender,
           COALESCE(o.education, w.education) AS education, COALESCE(o.avg_yearly_income, w.avg_yearly_income) AS avg_yearly_income,
           COALESCE(o.n, 0) AS old_copies, COALESCE(w.n, 0) AS new_copies
    FROM old_rows o FULL JOIN new_rows w
      ON o.customer_id IS NOT DISTINCT FROM w.customer_id AND o.gender IS NOT DISTINCT FROM w.gender
     AND o.education IS NOT DISTINCT FROM w.education AND o.avg_yearly_income IS NOT DISTINCT FROM w.avg_yearly_income
)
SELECT customer_id, gender, education, avg_yearly_income,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM customer_info) THEN 'added'
            WHEN customer_id NOT IN (SELECT customer_id FROM customer_info_next) THEN 'removed' ELSE 'changed' END AS change,
       old_copies, new_copies
FROM compared WHERE old_copies <> new_copies
