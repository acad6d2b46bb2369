SELECT name, height FROM listed_entities QUALIFY height = max(height) OVER ()
