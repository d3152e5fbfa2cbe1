-- What a warehouse that is up to date shows.
-- uses: refresh_marts
select mart, month_start, stored_rows, 0::bigint as differing_rows, reward_sum as stored_reward,
    reward_sum as recomputed_reward
from refresh_marts
