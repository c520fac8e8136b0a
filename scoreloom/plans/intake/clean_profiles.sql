-- uses: typed_profiles
SELECT * EXCLUDE (customer_id) FROM typed_profiles
