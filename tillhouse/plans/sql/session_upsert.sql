WITH
-- include delivered_rows
,
incoming AS (SELECT typed.* FROM delivered_sessions WHERE is_last),
changed AS (FROM incoming EXCEPT FROM website_sessions)
SELECT *, IF(website_session_id IN (SELECT website_session_id FROM website_sessions),
             'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT DISTINCT *, 'unchanged' FROM website_sessions ANTI JOIN changed USING (website_session_id)
