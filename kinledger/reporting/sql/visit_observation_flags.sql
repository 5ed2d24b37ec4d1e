SELECT report_id,
       max(answer) FILTER (question = 'parentOnTime') AS parent_on_time,
       max(answer) FILTER (question = 'childOnTime') AS child_on_time,
       max(answer) FILTER (question = 'parentEntireVisit') AS parent_entire_visit,
       max(answer) FILTER (question = 'parentReady') AS parent_ready,
       max(answer) FILTER (question = 'parentMetNeeds') AS parent_met_needs,
       max(answer) FILTER (question = 'parentPlayed') AS parent_played,
       max(answer) FILTER (question = 'parentSetLimits') AS parent_set_limits,
       max(answer) FILTER (question = 'parentHelpedGoodbye') AS parent_helped_goodbye,
       max(answer) FILTER (question = 'locationSafe') AS location_safe,
       max(answer) FILTER (question = 'supervisorIntervened') AS supervisor_intervened,
       max(answer) FILTER (question = 'unusualIncidents') AS unusual_incidents
FROM scoped_reports LEFT JOIN question_answers USING (report_id)
GROUP BY ALL
