WITH $blends
SELECT if(neighborhood NOT IN ($missing_tokens), neighborhood, 'Missing') AS neighborhood, count(*) AS n,
       sqrt(avg(pow(p_a - y_true, 2))) AS rmse_a, avg(abs(p_a - y_true)) AS mae_a,
       sqrt(avg(pow(p_b - y_true, 2))) AS rmse_b, avg(abs(p_b - y_true)) AS mae_b,
       if(rmse_b < rmse_a, 'b', 'a') AS better_model
FROM usable LEFT JOIN homes_train USING (id) GROUP BY 1
