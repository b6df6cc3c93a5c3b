WITH /*clean_sales*/
SELECT sku, revenue, cum_share, abc FROM abc
