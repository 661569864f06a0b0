WITH
-- include checkouts,
-- include depleted
FROM depleted
