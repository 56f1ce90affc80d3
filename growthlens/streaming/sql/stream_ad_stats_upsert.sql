-- stream_ad_stats_upsert: after all reports have arrived, the clean ad stats.
SELECT * FROM c_ad_stats
