SELECT DISTINCT category, subcategory, item_type, NULL::INT AS lifecycle_months FROM articles
