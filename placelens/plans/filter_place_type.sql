-- Catalog places whose categories include 'restaurant'.
SELECT place_id, name FROM places WHERE list_contains(types, 'restaurant')
