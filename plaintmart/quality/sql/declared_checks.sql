SELECT
    model, column_name, check_name,
    if(column_name = 'state' OR (model = 'fct_complaints' AND column_name IN ('company_key', 'state_key')), 'warn',
        'error')
        AS severity
FROM (
    SELECT model, unnest(column_names) AS column_name, check_names
    FROM (
        VALUES
            ('stg_complaints', ['complaint_id'], ['not_null', 'unique']),
            ('stg_complaints', ['date_received', 'product'], ['not_null']),
            ('stg_complaints', ['state'], ['accepted_values']),
            ('int_complaints_enriched', ['complaint_id'], ['not_null', 'unique']),
            ('int_complaints_enriched', ['product_category'], ['not_null', 'accepted_values']),
            ('dim_date', ['date_key'], ['not_null', 'unique']),
            ('dim_date', ['full_date'], ['not_null']),
            ('dim_product', ['product_key'], ['not_null', 'unique']),
            ('dim_product', ['product'], ['not_null']),
            ('dim_company', ['company_key'], ['not_null', 'unique']),
            ('dim_company', ['company_name'], ['not_null']),
            ('dim_geography', ['state_key'], ['not_null', 'unique']),
            ('dim_geography', ['state_abbrev'], ['not_null']),
            ('dim_issue', ['issue_key'], ['not_null', 'unique']),
            ('dim_issue', ['issue'], ['not_null']),
            ('fct_complaints', ['complaint_id'], ['not_null', 'unique']),
            (
                'fct_complaints',
                ['date_key', 'product_key', 'company_key', 'state_key', 'issue_key'],
                ['not_null', 'relationships']
            )
    ) AS declared (model, column_names, check_names)
), unnest(check_names) AS kinds (check_name)
