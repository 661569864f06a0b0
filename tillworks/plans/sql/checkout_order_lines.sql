WITH
-- include checkouts
FROM new_lines
