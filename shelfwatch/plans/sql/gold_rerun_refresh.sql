WITH silver_cards AS {{reloaded_silver}}
{{plans/gold_job}}
