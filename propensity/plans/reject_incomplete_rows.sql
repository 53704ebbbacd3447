-- Lead rows missing age, salary or label, with the missing column names.
SELECT user_id, captured_at, gender, age, estimated_salary, purchased,
       list_filter([CASE WHEN age IS NULL THEN 'age' END,
                    CASE WHEN estimated_salary IS NULL THEN 'estimated_salary' END,
                    CASE WHEN purchased IS NULL THEN 'purchased' END], lambda x: x IS NOT NULL) AS missing
FROM leads
WHERE age IS NULL OR estimated_salary IS NULL OR purchased IS NULL
