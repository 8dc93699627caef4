-- uses: report_months
SELECT meter_id, valid_from, the_month, month_end
FROM meter_history JOIN report_months ON valid_from <= month_end AND valid_to >= the_month
WHERE meter_id IS NOT NULL
