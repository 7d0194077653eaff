SELECT p.*, studio_sk, host_user_sk FROM stg_participants p JOIN fact_recording USING (recording_sk)
