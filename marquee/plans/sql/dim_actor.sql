-- dim_actor: over the tables of _warehouse.sql.
SELECT * FROM dim_actor
