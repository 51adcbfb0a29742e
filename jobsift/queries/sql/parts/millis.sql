epoch_us($1) // 1000 - (epoch_us($1) % 1000 < 0)::INT
