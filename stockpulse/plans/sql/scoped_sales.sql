WITH g AS (SELECT * FROM user_scopes WHERE principal = (SELECT MIN(principal) FROM user_scopes)),
k AS (SELECT s.store_key FROM dim_store s JOIN g ON g.role = 'store_manager' AND g.store_id = s.store_id
      UNION SELECT s.store_key FROM dim_store s JOIN g ON g.role = 'regional_manager' AND g.region = s.region)
SELECT f.* FROM fact_sales f WHERE EXISTS (SELECT 1 FROM g WHERE role = 'executive')
   OR f.store_key IN (SELECT store_key FROM k)
