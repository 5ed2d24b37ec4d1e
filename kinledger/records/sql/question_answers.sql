SELECT report_id, question,
       CASE WHEN (reply->>'$.answers.yes') = 'true' THEN 1
            WHEN (reply->>'$.answers.no') = 'true' THEN 0
            WHEN (reply->>'$.answers.na') = 'true' THEN 2 END AS answer
FROM (SELECT report_id, unnest(json_keys(body)) AS question, unnest(json_extract(body, '$.*')) AS reply
      FROM (SELECT report_id, if(json_valid(observations), observations, NULL) AS body FROM current_reports))
