SELECT utm_source,
       ((2e14::HUGEINT * count(*) FILTER (is_repeat_session = 1) + count(*)) // (2 * count(*))
         * 0.000000000001)::DECIMAL(15, 12) AS repeat_pct
FROM website_sessions GROUP BY ALL
