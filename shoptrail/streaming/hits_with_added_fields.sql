SELECT msg_partition, msg_offset, full_visitor_id, hit_time,
    CASE WHEN json_type(device) = 'VARCHAR' THEN nullif(device ->> '$', '') END AS device_kind,
    CASE WHEN json_type(ads) = 'BOOLEAN' THEN CAST(ads AS BOOLEAN) END AS consent_ads,
    CASE WHEN json_type(arms) = 'ARRAY'
        AND len([kind FOR kind IN json_type(arms, '$[*]') IF kind <> 'VARCHAR']) = 0
        THEN json_extract_string(arms, '$[*]') END AS trial_arms
FROM (
    SELECT *, CASE WHEN msg_time >= TIMESTAMPTZ '2025-05-05 00:00:00+00' THEN object END AS declared,
        json_extract(declared, '$.deviceKind') AS device,
        json_extract(declared, '$.consent.ads') AS ads,
        json_extract(declared, '$."trial.arms"') AS arms
    FROM (${message_hits})
    WHERE has_content
)
