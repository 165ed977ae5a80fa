SELECT DISTINCT topic, "partition", "offset", key, value, reason FROM checked WHERE reason IS NOT NULL
