{{bloom_build}}
