SELECT * FROM {{arrival_gold}}
