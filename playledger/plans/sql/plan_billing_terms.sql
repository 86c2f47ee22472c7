SELECT *, (SELECT count(*) FROM user_plan WHERE user_plan.plan_id = terms.plan_id) AS subscriptions FROM terms
