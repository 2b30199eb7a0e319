SELECT stand_id, sale_date, day_name, temperature, rainfall, flyers, price, sales FROM daily_sales
