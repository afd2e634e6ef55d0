SELECT unnest(['Lending', 'Cards', 'Banking', 'Debt', 'Other']) AS product_category
