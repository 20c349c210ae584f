-- Indicators of the known contract, internet and payment categories.
SELECT customerID, snapshot_at, loaded_at,
  coalesce((lower(trim(Contract)) = 'month-to-month')::INT, 0) AS contract_month_to_month,
  coalesce((lower(trim(Contract)) = 'one year')::INT, 0) AS contract_one_year,
  coalesce((lower(trim(Contract)) = 'two year')::INT, 0) AS contract_two_year,
  coalesce((lower(trim(InternetService)) = 'dsl')::INT, 0) AS internet_dsl,
  coalesce((lower(trim(InternetService)) = 'fiber optic')::INT, 0) AS internet_fiber_optic,
  coalesce((lower(trim(InternetService)) = 'no')::INT, 0) AS internet_no,
  coalesce((lower(trim(PaymentMethod)) = 'bank transfer (automatic)')::INT, 0) AS payment_bank_transfer,
  coalesce((lower(trim(PaymentMethod)) = 'credit card (automatic)')::INT, 0) AS payment_credit_card,
  coalesce((lower(trim(PaymentMethod)) = 'electronic check')::INT, 0) AS payment_electronic_check,
  coalesce((lower(trim(PaymentMethod)) = 'mailed check')::INT, 0) AS payment_mailed_check
FROM subscriber_extracts
