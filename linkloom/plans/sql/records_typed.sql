SELECT id, name, is_default, height, type_names[1] AS type_1, type_names[2] AS type_2 FROM entity_documents
