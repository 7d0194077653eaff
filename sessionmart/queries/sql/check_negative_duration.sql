SELECT recording_sk, recording_nk, duration_seconds FROM fact_recording WHERE duration_seconds < 0
