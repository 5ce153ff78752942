{{steps/silver_sink}}
