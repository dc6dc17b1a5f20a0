SELECT area_id, 'missing_comfort' AS problem, comfort_threshold, warning_threshold, alert_threshold
FROM area_thresholds WHERE comfort_threshold IS NULL
UNION ALL SELECT area_id, 'missing_warning', comfort_threshold, warning_threshold, alert_threshold
FROM area_thresholds WHERE warning_threshold IS NULL
UNION ALL SELECT area_id, 'missing_alert', comfort_threshold, warning_threshold, alert_threshold
FROM area_thresholds WHERE alert_threshold IS NULL
UNION ALL SELECT area_id, 'warning_not_below_alert', comfort_threshold, warning_threshold, alert_threshold
FROM area_thresholds WHERE warning_threshold >= alert_threshold
UNION ALL SELECT area_id, 'comfort_not_below_warning', comfort_threshold, warning_threshold, alert_threshold
FROM area_thresholds WHERE comfort_threshold >= warning_threshold
