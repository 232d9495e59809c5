SELECT marca, false AS is_new, marca_sk AS stored_sk FROM prior_dim_marca
UNION ALL
SELECT marca, true, NULL FROM result_of_brands ANTI JOIN prior_dim_marca USING (marca)
