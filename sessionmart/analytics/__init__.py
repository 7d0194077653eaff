"""Analytics built on the warehouse tables: engagement, revenue, usage, attendance and referrals."""
