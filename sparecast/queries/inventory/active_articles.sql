SELECT a.*, b.brand
FROM articles a JOIN brands b USING (brand_id)
WHERE sellable = 'Y' AND purchasable = 'Y' AND inventoried = 'Y' AND is_valid = 'Y' AND frozen = 'N'
