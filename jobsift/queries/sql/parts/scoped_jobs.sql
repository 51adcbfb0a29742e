-- Every job under the city key '', and again under its own city's.
SELECT *, unnest(if(city <> '', ['', lower(city)], [''])) AS city_key FROM {{annualized: jobs}}
