SELECT recording_sk, studio_sk FROM fact_recording ANTI JOIN dim_studio USING (studio_sk)
