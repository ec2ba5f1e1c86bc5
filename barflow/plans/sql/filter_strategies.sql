SELECT strategy_id, name,
       CASE lower(trim(risk_level)) WHEN 'low' THEN 'Low Risk' WHEN 'medium' THEN 'Medium Risk' WHEN 'high' THEN 'High Risk' END AS risk_label,
       array_to_string(list_transform(string_split(algorithm_type, '_'), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS algorithm_label,
       performance
FROM strategies WHERE is_active
