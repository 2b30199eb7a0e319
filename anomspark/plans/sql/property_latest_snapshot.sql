WITH
-- @include snapshot
SELECT * EXCLUDE (split) FROM split_snapshot
