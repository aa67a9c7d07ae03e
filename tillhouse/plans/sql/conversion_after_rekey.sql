-- include conversion_by_source
