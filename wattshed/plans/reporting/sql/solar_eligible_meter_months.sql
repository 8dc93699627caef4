-- uses: report_months
SELECT DISTINCT the_month, meter_id
FROM meter_history JOIN report_months ON valid_from <= month_end AND valid_to >= the_month
WHERE supply_connected = 'TRUE' AND solar_installed = 'Yes' AND meter_id IS NOT NULL
