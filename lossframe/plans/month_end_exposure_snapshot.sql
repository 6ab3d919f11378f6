SELECT exposure_hist_id, claim_number, exposure_order, exposure_type, loss_party_type,
       exposure_state, head_of_damage, coverage_sub_type, scd_start, scd_end
FROM exposure_hist WHERE retired_flag = 0 AND exposure_state IS NOT NULL AND exposure_state <> 'Draft'
      AND scd_start < TIMESTAMP '2026-07-01 00:00:00' AND scd_end >= TIMESTAMP '2026-07-01 00:00:00'
