-- uses: stage_flights
SELECT *, date_trunc('month', flight_date)::DATE AS flight_month,
    CASE WHEN scheduled_dep_tm BETWEEN 0 AND 2400 AND scheduled_dep_tm % 100 < 60
        THEN flight_date + to_hours(scheduled_dep_tm // 100) + to_minutes(scheduled_dep_tm % 100)
    END AS scheduled_dep
FROM stage_flights
