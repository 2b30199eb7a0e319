WITH
-- @include snapshot
SELECT parcelid, split FROM split_snapshot
