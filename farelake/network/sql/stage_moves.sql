SELECT onboard_stage_id AS a, alight_stage_id AS b, date_diff('microsecond', onboarded_at, alighted_at) AS micros
FROM {rides} WHERE a <> b AND a <> {zero_uuid} AND b <> {zero_uuid}
