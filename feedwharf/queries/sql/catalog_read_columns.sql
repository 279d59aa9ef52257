SELECT false AS use_prod_data, itemgrp_description, itemgrp_key, itemgrp_target_rtl_margin_pct, ts
FROM group_rows WHERE in_oldest
UNION ALL
SELECT true, itemgrp_description, itemgrp_key, itemgrp_target_rtl_margin_pct, ts
FROM group_rows WHERE in_newest
