-- uses: database_report_run
SELECT 1 AS issue_no, * FROM database_report_run
