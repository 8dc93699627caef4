-- uses: consumption_lines, report_months, meter_lga_dimension
WITH spans AS (
    SELECT meter_id, end_date, CASE WHEN start_date <= end_date THEN start_date ELSE end_date END AS first_day,
           CAST(coalesce(volume, 0) AS DOUBLE) / (end_date - first_day + 1) AS daily_kwh
    FROM consumption_lines
), shares AS (
    SELECT meter_id, the_month,
           sum(daily_kwh * (least(end_date, month_end) - greatest(first_day, the_month) + 1)) AS kwh
    FROM spans JOIN report_months ON first_day <= month_end AND end_date >= the_month
    GROUP BY meter_id, the_month
)
SELECT the_month, region_id, customer_class, sum(kwh) AS kwh, count(*) AS meter_count
FROM shares JOIN meter_lga_dimension USING (meter_id)
WHERE region_id IS NOT NULL AND customer_class IS NOT NULL
GROUP BY the_month, region_id, customer_class
