"""Reference SQL (DuckDB) for the streaming jobs' final results."""

from __future__ import annotations

from podlake.sources.raw import RAW_TABLES

LAND_RAW_RECORDINGS_SQL = "select * from raw_recordings"

LOAD_VOLUME_HOURLY_SQL = "\nunion all\n".join(f"""
select '{t}' as table_name, date_trunc('hour', _loaded_at) as load_hour, count(*) as rows_landed,
  count(distinct _filename) as files, count_if(raw_id is null) as null_id_rows,
  count(distinct raw_id) as distinct_ids
from {t} group by 2""" for t in RAW_TABLES)
