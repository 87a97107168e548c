-- Each date of the stored figures with the two ends and the running number of its calendar quarter.
SELECT quarter, date_trunc('quarter', quarter)::DATE AS first_day,
       (first_day + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS last_day,
       year(quarter) * 4 + quarter(quarter) AS quarter_no
FROM (SELECT quarter FROM charger_counts UNION SELECT quarter FROM vehicle_counts
      UNION SELECT quarter FROM charger_rates)
WHERE quarter IS NOT NULL
