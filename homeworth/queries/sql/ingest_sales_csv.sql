WITH $deliveries
SELECT * FROM accepted
