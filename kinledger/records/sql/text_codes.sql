SELECT list_name, name, min(code) AS code FROM code_lists GROUP BY ALL
