WITH
-- @include sales_z
SELECT stand_id, sale_date, z_score_temperature, z_score_rainfall, z_score_flyers, z_score_sales FROM sales_z
