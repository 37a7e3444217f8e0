{{index_build}}
