WITH
-- @include snapshot
SELECT parcelid, split, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, latitude, longitude, logerror
FROM split_snapshot
