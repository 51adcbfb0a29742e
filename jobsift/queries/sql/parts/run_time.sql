TIMESTAMPTZ '2024-07-15 00:00:00+00'
