-- Display fields of every learner.
SELECT userid_connect AS user_id,
       ${title_firstname_eng} || ' ' || ${title_lastname_eng} AS full_name,
       email,
       strftime(CAST(timezone('${tz}', to_timestamp(date_joined_lms)) AS DATE), '%b %y') AS joined_month
FROM users_new
